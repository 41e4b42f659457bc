"""Reusable DataFrame operators: metrics, funnels, the normalized layout and estimates."""
