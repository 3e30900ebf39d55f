"""Readers and writers: landed payload tables, the message log (files or Kafka) and scans."""
