"""I/O for tables, folders and topics, and serialization of messages and profiles."""
