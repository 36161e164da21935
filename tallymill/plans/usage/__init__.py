"""Usage analytics reports: activity, sessions, retention, conversion and latency."""
