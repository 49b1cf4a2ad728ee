"""Statistical models for planning and control. They never modify facts or mappings."""
