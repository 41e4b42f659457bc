"""End-to-end report plans: each builds one lazy DataFrame from the event table."""
