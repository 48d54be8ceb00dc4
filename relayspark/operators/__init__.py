"""DataFrame operators: messages, change logs, ordered scans, graphs, sketches."""
