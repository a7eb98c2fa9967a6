"""Alert generation, validation, rendering and routing. The outbox consumer handles delivery.

An alert has an id, a timestamp, a type, a severity, a title, a message, ``metadata`` as an ordered
list of name-value pairs, and optional ``recipients``.
"""
