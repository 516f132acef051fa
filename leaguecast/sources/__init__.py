"""Readers for the stored tables and landed payloads, and writers for the stores."""
