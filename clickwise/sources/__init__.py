"""Inputs: stored tables, raw click logs, typed click tables, report folders and synthetic clicks."""
