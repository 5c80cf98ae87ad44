"""Reading the stored tables and writing exports and table stores."""
