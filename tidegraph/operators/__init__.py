"""General graph operators: messages, combiners and the vertex program loop."""
