"""Jobs that build and maintain warehouse tables."""
