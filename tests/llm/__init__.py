"""Tests for the corpus operators. All texts, pages, chats and vectors built here are synthetic."""
