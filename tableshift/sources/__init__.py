"""Legacy sources (declared schemas, strict reads, key-range scans) and target sinks."""
