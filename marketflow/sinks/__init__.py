"""File sinks: table formats, CSV options and the landed daily datasets."""
