"""Readers and writers: raw exports, stored layers and JDBC tables."""
