"""End-to-end jobs built from the operators; each reads tables from a folder."""
