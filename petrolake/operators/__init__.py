"""DataFrame -> DataFrame operators for production, logistics, reliability and flow models."""
