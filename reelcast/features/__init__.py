"""Point-in-time features that use only data available before a film's release."""
