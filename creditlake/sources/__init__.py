"""Readers for feeds, message logs and paged APIs."""
