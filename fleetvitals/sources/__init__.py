"""Readers and writers: landed feeds, report files and relational databases."""
