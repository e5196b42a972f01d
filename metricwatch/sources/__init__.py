"""Readers of the rule file, the schema registry export, framed messages and table folders."""
