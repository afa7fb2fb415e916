"""Jobs that make reports cheaper through summary tables and file layout, and measure the gain."""
