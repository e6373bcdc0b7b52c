"""Data I/O: declared sources, CSV landing files, seeds, generators and table storage."""
