"""Entry points for running each network analysis on an export directory."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.inputs import read_periods
from coverlake.sources.export import read_master
