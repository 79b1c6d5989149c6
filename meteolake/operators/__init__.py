"""DataFrame-to-DataFrame operators over observations, requests and replies."""
