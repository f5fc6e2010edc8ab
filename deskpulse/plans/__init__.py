"""End-to-end jobs and ready-made runs over a folder of tables."""
