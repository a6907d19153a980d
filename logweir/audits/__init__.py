"""Data quality audits for feeds and loads, covering completeness and the causes of data loss."""
