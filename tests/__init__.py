"""Test suite for cartloom."""
