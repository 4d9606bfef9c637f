"""Data quality audits for exports and for records excluded from Silver."""
