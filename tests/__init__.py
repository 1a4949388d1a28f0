"""Tests for the tidecast library."""
