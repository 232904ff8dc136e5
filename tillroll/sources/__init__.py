"""Where data enters and leaves: feed tables, raw CSV files and lines, CSV export."""
