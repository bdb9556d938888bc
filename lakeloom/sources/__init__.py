"""Readers: files, folders, manifests, catalog tables, JDBC and HTTP payloads."""
