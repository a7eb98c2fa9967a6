"""Templates for the names and standard notices of common licences, keyed by label."""

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at
    your option) any later version."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        _GNU_NOTICE.format(name=name, version=version),
    )


TEMPLATES = {
    "agpl-3": _gnu_templates("Affero General Public License", "3"),
    "apache-2": (
        "Apache License, Version 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    "bsd-2-clause": ("BSD 2-Clause License", _BSD_CONDITIONS),
    "bsd-3-clause": (
        "BSD 3-Clause License",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "gpl-2": _gnu_templates("General Public License", "2"),
    "gpl-3": _gnu_templates("General Public License", "3"),
    "isc": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "lgpl-2.1": _gnu_templates("Lesser General Public License", "2.1"),
    "lgpl-3": _gnu_templates("Lesser General Public License", "3"),
    "mit": (
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    "mpl-2": (
        "Mozilla Public License, Version 2",
        "Mozilla Public License, v. 2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
