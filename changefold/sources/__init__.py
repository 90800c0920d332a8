"""Reading, writing, importing and exporting keyed logs."""
