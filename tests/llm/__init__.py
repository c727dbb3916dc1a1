"""Tests for the corpus operators. All texts, pages and corrupt archives they generate are synthetic."""
