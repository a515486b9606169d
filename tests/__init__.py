"""Test suite for tillhouse."""
