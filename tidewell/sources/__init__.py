"""Inputs and outputs: stored tables and directory trees."""
