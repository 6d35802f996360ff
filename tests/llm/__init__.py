"""Tests for the corpus operators and pipeline. All texts, pages and URLs are synthetic."""
