"""DataFrame -> DataFrame operators over the enriched sales table and the symptom tables."""
