"""Data quality tests that gate publication, and audits that diagnose feed and load problems."""
