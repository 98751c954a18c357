"""Streaming profiles: running metrics and frequencies of tables read as streams."""
