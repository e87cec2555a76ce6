"""End-to-end jobs: queries over a folder of raw tables, table preparation and the reports job."""
