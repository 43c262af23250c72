"""Readers and writers: the landing area of envelope files and the raw table."""
