"""Sources and sinks: ordered line scans, record repair, CSV parsing, writers."""
