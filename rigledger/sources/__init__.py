"""Landed input tables and the JSON feeds inside them."""
