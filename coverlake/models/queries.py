"""Entry points for running each model on an export directory."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.inputs import read_periods
