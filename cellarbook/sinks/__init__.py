"""Sinks that commit atomically, so interrupted or retried jobs never expose partial output."""
