"""File and network I/O: deliveries, exports, fetchers and the state folder."""
