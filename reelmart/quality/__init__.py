"""Data quality: source checks, warehouse audits and entity resolution for films."""
