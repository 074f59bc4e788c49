"""DataFrame-to-DataFrame operators over readings and text lines."""
