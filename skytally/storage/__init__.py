"""Result storage: atomic publishing, versioned stores and the shared work folder."""
