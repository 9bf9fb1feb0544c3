"""Readers that turn tables, folders and file contents into sales lines."""
