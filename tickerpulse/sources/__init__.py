"""Readers for the message logs, forum records, price polls and word lists."""
