"""End-to-end jobs: the warehouse load, the file flow and the exports."""
