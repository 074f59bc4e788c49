"""Readers that turn stored or arriving data into the frames the operators use."""
