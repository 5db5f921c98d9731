"""Writers for warehouse tables."""
