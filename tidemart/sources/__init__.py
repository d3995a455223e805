"""Raw sources, the country lookup, and table sinks."""
