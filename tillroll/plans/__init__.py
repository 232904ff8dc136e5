"""Jobs: complete runs over a folder of delivered tables, each returning a DataFrame."""
