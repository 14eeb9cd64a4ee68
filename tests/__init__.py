"""Tests for the library. All users, businesses, texts and malformed lines are synthetic."""
