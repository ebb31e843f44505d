"""Data quality audits for the warehouse, the report and billing."""
