"""Continuous maintenance of the daily aggregates and the report while loads arrive."""
