-- The declarations that name both a VM and a host.
SELECT * FROM host_declarations WHERE virtual_device <> '' AND physical_device <> ''
