"""End-to-end jobs and ready-made reports that read a data folder."""
