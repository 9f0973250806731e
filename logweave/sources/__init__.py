"""Reading raw logs: tables of delivered lines, text files, whole files."""
