"""Exam analytics: rankings, trends and statistics over a school's exam results."""
