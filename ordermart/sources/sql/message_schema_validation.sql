WITH $validated_messages
SELECT * FROM validated
