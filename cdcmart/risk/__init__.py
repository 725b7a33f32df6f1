"""Payment monitoring: suspicious pattern detection and graph analysis of transfers and shared emails."""
