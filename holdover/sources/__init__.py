"""Schema definitions and readers for tables and topics."""
