"""Data layer for a patient portal: login, encounter and claim lists, summaries, access scope and chat."""
