"""Column expressions shared by the jobs: parsing, ID repair and code books."""
